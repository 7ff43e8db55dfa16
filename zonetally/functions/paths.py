"""Column expressions that extract file metadata from the zone-relative ``path`` column.

The usual layout is ``<market>/<dataset>/<cadence>/Files/[<subfolder>/]<yyyyMMdd>/<filename>``.
A segment is null if the path is too short to contain it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonetally.functions import values

# Routing evaluates these many times per path, and substring_index is far cheaper than split.
_DATASET_EXPR = "if(contains(path, '/'), substring_index(substring_index(path, '/', 2), '/', -1), NULL)"
_FOLDER_EXPR = "if(contains(path, '/'), substring_index(substring_index(path, '/', -2), '/', 1), NULL)"
_FILENAME_EXPR = "substring_index(path, '/', -1)"


def market() -> Column:
    return F.expr("substring_index(path, '/', 1)")


def dataset() -> Column:
    return F.expr(_DATASET_EXPR)


def folder() -> Column:
    return F.expr(_FOLDER_EXPR)


def filename() -> Column:
    return F.expr(_FILENAME_EXPR)


def parent() -> Column:
    """Return the parent folder's path, or an empty string for a file at the zone root."""
    return F.expr(f"left(path, length(path) - length({_FILENAME_EXPR}) - 1)")


def filename_contains_dataset() -> Column:
    """Check whether the filename contains its dataset name."""
    return F.expr(f"contains({_FILENAME_EXPR}, {_DATASET_EXPR})")


def is_csv() -> Column:
    return F.expr("path LIKE '%.csv'")


def is_manifest() -> Column:
    return F.expr("path LIKE '%.metadata.csv'")


def is_data_file() -> Column:
    return F.expr(
        "path LIKE '%.csv' AND path NOT LIKE ALL ('%metadata.csv', '%schema.csv')"
    )


def kind() -> Column:
    """Classify the path of a CSV object as ``manifest``, ``schema`` or ``data``."""
    return F.expr("""
        CASE WHEN path LIKE '%metadata.csv' THEN 'manifest'
            WHEN path LIKE '%schema.csv' THEN 'schema' ELSE 'data' END
    """)


def contains_sidecar_keyword() -> Column:
    """Check whether ``metadata`` or ``schema`` appears anywhere in the path, including folders."""
    return F.expr("path LIKE ANY ('%metadata%', '%schema%')")


def folder_date() -> Column:
    """Format the folder name as a date without validating it: ``202503`` becomes ``2025-03-``."""
    return _format_dashed_date(_FOLDER_EXPR)


def delivery_date() -> Column:
    """Parse the folder name as a date, or return null if it is not a valid date."""
    return values.date(folder_date())


def filename_date() -> Column:
    """Parse the filename's date prefix, or return null if it is not a valid date."""
    return values.date(_format_dashed_date(f"left({_FILENAME_EXPR}, 8)"))


def manifest_path() -> Column:
    """Return the path of a data file's manifest."""
    return F.regexp_replace("path", r"\.csv\z", ".metadata.csv")


def data_path() -> Column:
    """Map a manifest path to the path of its data file, leaving other paths unchanged."""
    return F.regexp_replace("path", r"\.metadata\.csv\z", ".csv")


def reject_path() -> Column:
    """Map a data file to its validation reject file: ``A/Files/B/NAME`` to ``A/Errors/B_NAME``."""
    pattern = r"(?s)\A(.*?)/Files/(.*)/([^/]*)\z"
    replaced = F.regexp_replace("path", pattern, "$1/Errors/$2_$3")
    return F.when(F.col("path").rlike(pattern), replaced)


def encode_storage_name(part: Column) -> Column:
    """Return a filesystem-safe name for one ``part`` of a CSV object, usually just its path.

    Folder names that are empty, ``.`` or ``..``, or that could collide with a filename, are
    escaped with a trailing ``~``. Parts after the first (part 0) get a ``~<part>`` suffix.
    """
    escaped = F.regexp_replace(
        "path", r"(?<![^/])(\.{0,2}|[^/]*(?:\.csv|~\d*))/", "$1~/"
    )
    return F.concat_ws("~", escaped, F.when(part > 0, part))


def decode_storage_name() -> dict[str, Column]:
    """Invert ``encode_storage_name`` on the ``path`` column, returning ``path`` and ``part``."""
    return {
        "path": F.regexp_replace("path", r"~(?=/)|~\d+\z", ""),
        "part": F.expr(r"bigint('0' || regexp_extract(path, r'~(\d+)\z', 1))"),
    }


def _format_dashed_date(expr: str) -> Column:
    return F.expr(
        f"left({expr}, 4) || '-' || substr({expr}, 5, 2) || '-' || substr({expr}, 7)"
    )
