"""Column expressions for paths, CSV text, values, failure markers, JSON payloads and time.

Expressions used by nearly every plan are written as SQL strings. A SQL string takes one Py4J
call to the JVM, whereas building the same expression from ``Column`` objects takes hundreds.
"""
