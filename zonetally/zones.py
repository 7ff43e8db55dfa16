"""Data lake zone definitions and the interface that zone storage backends implement."""

from collections.abc import Collection
from typing import NamedTuple, Protocol, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE = "SOURCE"
RAW = "RAW"
CERT = "CERT"
ANALYTIC = "ANALYTIC"
CERTIFY = "CERTIFY"

DATA_ZONES = (RAW, CERT, ANALYTIC)
# The CERT zone is named CERTIFY in the error folders.
REJECT_ZONES = (RAW, CERTIFY)
# Files have a header record in this zone only.
HEADER_ZONE = ANALYTIC


class Hop(NamedTuple):
    """A transition between adjacent zones, and the error zone that holds its rejected records."""

    upstream: str
    downstream: str
    reject_zone: str

    @property
    def name(self) -> str:
        return f"{self.upstream}>{self.downstream}"


HOPS = (Hop(RAW, CERT, RAW), Hop(CERT, ANALYTIC, CERTIFY))


class Zones(Protocol):
    """Interface for reading text files, grouped by zone, in blocks of whole lines.

    Block size is bounded, so an arbitrarily large file can be split across many tasks.
    """

    @property
    def objects(self) -> DataFrame:
        """The object listing: one row per ``zone`` and ``path``, with ``landed_at`` where known."""

    @property
    def lines(self) -> DataFrame:
        """Every physical ``line`` with its ``zone``, ``path`` and ``line_no`` (gaps allowed)."""

    def only(
        self,
        zones: Collection[str] | None = None,
        datasets: Collection[str] | None = None,
    ) -> Self:
        """Filter to the given zones and datasets, without listing the others."""

    def beside(self, files_df: DataFrame) -> Self:
        """Filter every zone to objects that share a parent folder with a path in ``files_df``."""

    def blocks(self, files_df: DataFrame) -> DataFrame:
        """Expand ``files_df`` to one row per block; an empty file keeps one row.

        Adds the columns ``block`` (sort key within the file), ``lines`` (line count), ``filled``
        (non-blank line count), ``flips`` (whether the block has an odd number of quotes) and
        ``starts`` (number of records starting in the block, assuming it begins outside quotes).
        """

    def with_text(
        self, blocks_df: DataFrame, max_blocks: int | None = None
    ) -> DataFrame:
        """Add a ``text`` column to ``blocks_df``, in which every line ends with a line feed.

        ``max_blocks``, if given, must be a guaranteed upper bound on the number of blocks.
        """


def in_zone(*zones: str) -> Column:
    """Return a predicate that tests whether the row's ``zone`` is one of ``zones``."""
    return F.col("zone").isin(*zones)


def zone_column_name(zone: str, measure: str) -> str:
    """Return the pivoted column name for a zone's measure, such as ``raw_records``."""
    return f"{zone.lower()}_{measure}"


def pivot_by_zone(measure: str, zones: tuple[str, ...] = DATA_ZONES) -> list[Column]:
    """Return aggregates that pivot a file's per-zone rows into one ``measure`` column per zone."""
    return [
        F.expr(
            f"max(if(zone = '{zone}', {measure}, NULL)) AS {zone_column_name(zone, measure)}"
        )
        for zone in zones
    ]


def explode_hops(measure: str) -> Column:
    """Explode ``pivot_by_zone`` columns into ``hop``, ``upstream`` and ``downstream`` rows."""
    hop_structs = [
        f"struct('{hop.name}' AS hop, {zone_column_name(hop.upstream, measure)} AS upstream,"
        f" {zone_column_name(hop.downstream, measure)} AS downstream)"
        for hop in HOPS
    ]
    return F.expr(f"inline(array({', '.join(hop_structs)}))")
