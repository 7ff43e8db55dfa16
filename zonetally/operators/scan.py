"""Count and read CSV records in parallel, without funneling a whole file through one task.

Quoted line breaks make the parsing of a line depend on all preceding lines, so a scan has two
phases. It first builds an index with one small row per block of lines, recording whether the
block starts inside quotes and how many records precede it. Counts come from the index alone.
To read the cells, each block is then parsed independently.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonetally.catalog import Catalog
from zonetally.functions import csv, values
from zonetally.functions.columns import computed_once, concat_ordered, coalesce_zero
from zonetally.operators.skew import join_lookup
from zonetally.workspace import checkpoint, checkpoint_with_metrics
from zonetally.zones import HEADER_ZONE, Zones

_HEADER_COUNT_SQL = f"int(zone = '{HEADER_ZONE}')"
_SPANS_BLOCKS_SQL = "open_before OR open_after"


def scan_files(zones: Zones, files_df: DataFrame) -> "Scan":
    """Index the files given as distinct rows of ``zone``, ``path`` and any pass-through columns."""
    file_window = Window.partitionBy(*files_df.columns).orderBy("block")
    preceding_blocks = file_window.rowsBetween(Window.unboundedPreceding, -1)
    records_before = coalesce_zero(F.sum("started").over(preceding_blocks)) - F.expr(
        _HEADER_COUNT_SQL
    )
    index_df = (
        zones.blocks(files_df)
        .withColumns(csv.propagate_quote_state(file_window))
        .withColumn("records_before", records_before)
        .withColumn("open_after", F.expr("open_before != flips"))
        .drop("filled", "flips", "starts")
    )
    index_df, metrics = checkpoint_with_metrics(
        index_df,
        blocks=F.count("*"),
        straddled_blocks=F.expr(f"count_if({_SPANS_BLOCKS_SQL})"),
    )
    return Scan(zones, index_df, tuple(files_df.columns), **metrics)


@dataclass(frozen=True)
class Scan:
    """A set of indexed files. Every result starts with the columns passed to ``scan_files``.

    ``record_no`` numbers a file's data records from 1; a header has number 0.
    """

    zones: Zones
    index: DataFrame
    file_columns: tuple[str, ...]
    blocks: int
    straddled_blocks: int

    def where(self, condition: Column | str) -> "Scan":
        """Return a scan filtered to the files that match ``condition``."""
        return replace(self, index=self.index.filter(condition))

    def recounted(self) -> "Scan":
        """Recompute ``straddled_blocks``, which is only an upper bound after ``where``."""
        straddled_count = (
            self.straddled_blocks and self.index.filter(_SPANS_BLOCKS_SQL).count()
        )
        return replace(self, straddled_blocks=straddled_count)

    def with_file_columns(self, **columns: Column) -> "Scan":
        """Add pass-through columns, evaluated once per block instead of once per record."""
        index_df = self.index.withColumns(columns)
        return replace(
            self, index=index_df, file_columns=(*self.file_columns, *columns)
        )

    def among(self, files_df: DataFrame) -> "Scan":
        """Restrict the scan to ``files_df`` (one row per ``path``) and pass its columns through."""
        extra_cols = [
            name for name in files_df.columns if name not in self.file_columns
        ]
        index_df = join_lookup(
            self.index, files_df.select("path", *extra_cols), ["path"]
        )
        return replace(
            self, index=index_df, file_columns=(*self.file_columns, *extra_cols)
        )

    def around(self, record_numbers_col: str) -> "Scan":
        """Prune to the blocks covering an array of record numbers; other records may be truncated."""
        bounds_sql = (
            "records_before + int(NOT open_before) AND records_before + started"
        )
        return self.where(
            f"exists({record_numbers_col}, number -> number BETWEEN {bounds_sql})"
        )

    def record_numbers(self) -> DataFrame:
        """Return the ``record_no`` of every data record, using only the index."""
        record_no = F.explode(
            F.expr("sequence(records_before + 1, records_before + started)")
        )
        numbered_df = self.index.filter("started > 0").withColumn(
            "record_no", record_no
        )
        return numbered_df.filter("record_no > 0").select(
            *self.file_columns, "record_no"
        )

    def counts(self) -> DataFrame:
        """Count the physical ``lines`` and data ``records`` of each file, including empty files."""
        return self.index.groupBy(*self.file_columns).agg(
            F.expr("coalesce(sum(lines), 0) AS lines"),
            F.expr(f"greatest(sum(started) - {_HEADER_COUNT_SQL}, 0) AS records"),
        )

    def records(self) -> DataFrame:
        """Return one row per data record, with ``record_no``, ``record`` text and ``cells``."""
        return self._parse("record_no > 0")

    def uncut_records(self) -> DataFrame:
        """Return the ``records`` contained in a single block, which is nearly all of them."""
        return _with_cells(self._uncut().filter("record_no > 0"))

    def fragments(self) -> DataFrame:
        """Return the data records that span blocks, with one row per record and block.

        After an unbalanced quote, such a record may extend to the end of its file. A fragment has
        the columns of a record plus ``first_position``, the offset of its ``cells`` in that record.
        A cell split by a block boundary is the last of one fragment and the first of the next.
        """
        record_keys = [*self.file_columns, "record_no"]
        if not self.straddled_blocks:
            column_types = {
                "record_no": "bigint",
                "record": "string",
                "cells": "array<string>",
            }
            null_exprs = [
                f"cast(NULL AS {data_type}) AS {name}"
                for name, data_type in column_types.items()
            ]
            return self.index.limit(0).selectExpr(
                *self.file_columns, *null_exprs, "0 AS first_position"
            )
        fragments_df = checkpoint(
            self._cut().withColumn("cells", csv.parse_cells("piece")).drop("piece")
        )
        record_window = Window.partitionBy(*record_keys).orderBy("block")
        first_position = F.sum("commas").over(record_window) - F.col("commas")
        positions_df = fragments_df.selectExpr(
            *record_keys, "block", "size(cells) - 1 AS commas"
        ).select(
            "zone",
            "path",
            "block",
            "record_no",
            first_position.cast("int").alias("first_position"),
        )
        joined_df = fragments_df.join(
            positions_df.hint("merge"), ["zone", "path", "block", "record_no"]
        )
        return joined_df.select(*record_keys, "record", "cells", "first_position")

    def parts(self) -> DataFrame:
        """Return all data records as ``fragments``; a single-block record is one fragment."""
        return (
            self.uncut_records()
            .withColumn("first_position", F.lit(0))
            .union(self.fragments())
        )

    def whole_blocks(self) -> DataFrame:
        """Return the ``text`` and leading ``headers`` count of each block with no split record."""
        blocks_df = self.index.filter(f"lines > 0 AND NOT ({_SPANS_BLOCKS_SQL})")
        header_count = F.greatest(-F.col("records_before"), F.lit(0)).alias("headers")
        return self.zones.with_text(blocks_df, self.blocks).select(
            *self.file_columns, header_count, "text"
        )

    def straddled(self) -> "Scan":
        """Return a scan filtered to the blocks that start or end in the middle of a record."""
        filtered_scan = self.where(_SPANS_BLOCKS_SQL).recounted()
        return replace(filtered_scan, blocks=filtered_scan.straddled_blocks)

    def headers(self) -> DataFrame:
        """Return the header record of each file that has one, reading only its leading blocks."""
        header_scan = self.where(
            "records_before < 0 OR (records_before = 0 AND open_before)"
        )
        return header_scan._parse("record_no = 0")

    def rows(self, catalog: Catalog) -> DataFrame:
        """Apply the schema of ``table_name`` to ``records``, adding ``row_values`` and ``row_key``."""
        return with_row_values_and_key(
            self.with_file_columns(in_key=catalog.columns()["in_key"]).records()
        )

    def values(self, catalog: Catalog, *data_types: str) -> DataFrame:
        """Return a ``position`` and ``value`` per record and column, optionally filtered by type."""
        positions = catalog.columns(*data_types)["position"]
        return explode_values(self.with_file_columns(positions=positions).records())

    def _parse(self, condition: str) -> DataFrame:
        records_df = self._uncut()
        if self.straddled_blocks:
            fragments_by_record = self._cut().groupBy(*self.file_columns, "record_no")
            records_df = records_df.union(
                fragments_by_record.agg(concat_ordered("record", "block"))
            )
        return _with_cells(records_df.filter(condition))

    def _uncut(self) -> DataFrame:
        pieces_df = self._pieces(self.index.filter("lines > 0"), self.blocks)
        return pieces_df.filter("NOT cut").select(
            *self.file_columns, "record_no", "record"
        )

    def _cut(self) -> DataFrame:
        straddled_df = self.index.filter(f"lines > 0 AND ({_SPANS_BLOCKS_SQL})")
        return self._pieces(straddled_df, self.straddled_blocks).filter("cut")

    def _pieces(self, blocks_df: DataFrame, max_blocks: int) -> DataFrame:
        """Split each block into records, flagging those that cross a block boundary as ``cut``.

        A block that starts inside quotes is parsed with a quote prepended. Its first piece,
        number 0, is then the continuation of a record from an earlier block.
        """
        one_record_per_line = F.expr("started = lines AND NOT open_after")
        parsed_records = csv.records("""if(open_before, '"' || text, text)""")
        split_lines = F.when(
            one_record_per_line, F.expr(r"slice(split(text, '\n'), 1, int(lines))")
        )
        return (
            self.zones.with_text(blocks_df, max_blocks)
            .select(
                "*",
                F.posexplode(split_lines.otherwise(parsed_records)).alias(
                    "place", "piece"
                ),
            )
            .selectExpr("*", "place + int(NOT open_before) AS piece_no")
            .selectExpr(
                *self.file_columns,
                "block",
                "piece",
                "records_before + piece_no AS record_no",
                "if(piece_no = 0, substr(piece, 2), piece) AS record",
                "piece_no = 0 OR (open_after AND piece_no = started) AS cut",
            )
        )


def _with_cells(records_df: DataFrame) -> DataFrame:
    return computed_once(records_df, "cells", csv.parse_cells("record"))


def with_row_values_and_key(records_df: DataFrame) -> DataFrame:
    """Derive ``row_values`` and ``row_key`` from ``cells`` and the table's ``in_key`` flags."""
    rows_df = computed_once(
        records_df, "row_values", values.parse_row("cells", "size(in_key)")
    )
    return rows_df.withColumn("row_key", values.row_key("row_values", "in_key")).drop(
        "in_key"
    )


def explode_values(records_df: DataFrame) -> DataFrame:
    """Explode the ``cells`` at ``positions`` into one row per ``position`` and ``value``."""
    exploded_df = records_df.withColumn("position", F.explode("positions"))
    value = values.parse_cell("get(cells, position)")
    return exploded_df.withColumn("value", value).drop("positions", "cells", "record")
