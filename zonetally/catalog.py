"""Lake configuration: datasets, routing rules and warehouse table schemas."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonetally.functions.columns import column, typed_literal
from zonetally.functions.values import STRING

_COLUMN_FIELDS = ("ordinal", "column_name", "data_type")
_DATASET_SCHEMA = (
    "struct<dataset:string, cadence:string, prefix:string, dated_names:boolean>"
)
_COLUMN_SCHEMA = (
    "struct<position:int, ordinal:int, column_name:string, data_type:string,"
    " required:boolean, in_key:boolean>"
)


@dataclass(frozen=True)
class Dataset:
    """A source feed. With ``dated_names``, its files are named ``<prefix><date>_<key>.csv``."""

    dataset: str
    cadence: str
    prefix: str
    dated_names: bool = False


@dataclass(frozen=True)
class TableColumn:
    """A column of a warehouse table. Type, ``required`` and key are declared, not enforced."""

    ordinal: int
    column_name: str
    data_type: str = STRING
    required: bool = False
    in_key: bool = False


@dataclass(frozen=True)
class Catalog:
    """Datasets, routes and table schemas, with lookups that require no join or shuffle."""

    datasets: Mapping[str, Dataset] = field(default_factory=dict)
    prefix_routes: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    name_keys: Mapping[str, str] = field(default_factory=dict)
    key_tables: Mapping[str, str] = field(default_factory=dict)
    tables: Mapping[str, tuple[TableColumn, ...]] = field(default_factory=dict)

    @classmethod
    def from_entries(
        cls,
        datasets: Collection[Mapping] = (),
        prefix_routes: Collection[Mapping] = (),
        name_keys: Collection[Mapping] = (),
        key_tables: Collection[Mapping] = (),
        warehouse_columns: Collection[Mapping] = (),
    ) -> "Catalog":
        """Build a catalog from rows, dropping duplicates and raising on conflicting entries."""
        datasets_by_name = {}
        routes = {}
        keys_by_filename = {}
        tables_by_key = {}
        columns_by_table = {}
        for entry in datasets:
            _add(datasets_by_name, entry["dataset"], Dataset(**entry))
        for entry in prefix_routes:
            _add(
                routes.setdefault(entry["dataset"], {}),
                entry["table_key"],
                entry["table_name"],
            )
        for entry in name_keys:
            _add(keys_by_filename, entry["filename"], entry["table_key"])
        for entry in key_tables:
            _add(tables_by_key, entry["table_key"], entry["table_name"])
        for entry in map(dict, warehouse_columns):
            table_columns = columns_by_table.setdefault(entry.pop("table_name"), {})
            _add(table_columns, entry["ordinal"], TableColumn(**entry))
        schemas = {
            name: tuple(table_columns[ordinal] for ordinal in sorted(table_columns))
            for name, table_columns in sorted(columns_by_table.items())
        }
        return cls(datasets_by_name, routes, keys_by_filename, tables_by_key, schemas)

    def entries(self) -> dict[str, list[dict]]:
        """Serialize the catalog to the rows accepted by ``from_entries``."""
        return {
            "datasets": [asdict(dataset) for dataset in self.datasets.values()],
            "prefix_routes": [
                {"dataset": dataset, "table_key": key, "table_name": table}
                for dataset, routes in self.prefix_routes.items()
                for key, table in routes.items()
            ],
            "name_keys": [
                {"filename": n, "table_key": key} for n, key in self.name_keys.items()
            ],
            "key_tables": [
                {"table_key": k, "table_name": t} for k, t in self.key_tables.items()
            ],
            "warehouse_columns": [
                {"table_name": name, **asdict(col)}
                for name, table_columns in self.tables.items()
                for col in table_columns
            ],
        }

    def routed_tables(self) -> list[str]:
        """Return the target tables of all routes, whether or not they exist."""
        prefix_tables = [
            table for routes in self.prefix_routes.values() for table in routes.values()
        ]
        return sorted({*prefix_tables, *self.key_tables.values()})

    def require_datasets(self, names: Iterable[str]) -> None:
        unknown = sorted(set(names) - set(self.datasets))
        if unknown:
            raise ValueError(f"Unknown datasets: {', '.join(unknown)}")

    def without_columns(self, excluded: Collection[str]) -> "Catalog":
        """Return a catalog for files that omit these columns; later positions shift left."""
        tables = {
            name: tuple(col for col in table_columns if col.column_name not in excluded)
            for name, table_columns in self.tables.items()
        }
        return replace(self, tables=tables)

    def feeds(self) -> Column:
        """Return a map literal from dataset name to the fields of its ``Dataset``."""
        datasets_by_name = {
            name: asdict(dataset) for name, dataset in self.datasets.items()
        }
        return typed_literal(datasets_by_name, f"map<string, {_DATASET_SCHEMA}>")

    def table_names(self) -> Column:
        return typed_literal(list(self.tables), "array<string>")

    def columns(self, *data_types: str, table: Column | str = "table_name") -> Column:
        """Return a table's columns in order, optionally filtered by data type.

        Each element has the fields of ``TableColumn`` and its zero-based ``position`` in a row.
        The result is null for an unknown table.
        """
        columns_by_table = {
            name: [
                {"position": position, **asdict(col)}
                for position, col in enumerate(table_columns)
                if not data_types or col.data_type in data_types
            ]
            for name, table_columns in self.tables.items()
        }
        return typed_literal(columns_by_table, f"map<string, array<{_COLUMN_SCHEMA}>>")[
            column(table)
        ]

    def describe(self, df: DataFrame) -> DataFrame:
        """Add ``ordinal``, ``column_name`` and ``data_type`` by table name and ``position``."""
        column_metadata = self.columns()[F.col("position")]
        return df.withColumns({name: column_metadata[name] for name in _COLUMN_FIELDS})

    def position_of(
        self, column_name: str, table: Column | str = "table_name"
    ) -> Column:
        """Return the zero-based position of a table's first column with this name, or null."""
        positions = {}
        for name, table_columns in self.tables.items():
            column_names = [col.column_name for col in table_columns]
            if column_name in column_names:
                positions[name] = column_names.index(column_name)
        return typed_literal(positions, "map<string, int>")[column(table)]


def _add(entries: dict, key: str | int, value: object) -> None:
    if entries.setdefault(key, value) != value:
        raise ValueError(
            f"Conflicting catalog entries for {key!r}: {entries[key]!r}, {value!r}"
        )
