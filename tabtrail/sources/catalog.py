"""Register warehouse tables in the Spark catalog for SQL users and dashboards."""

from tabtrail.sources.warehouse import Warehouse


def publish(warehouse: Warehouse, name: str, database: str = "default") -> None:
    """Register a table in the catalog, first creating it empty if it is declared but missing."""
    warehouse.ensure(name)
    unpublish(warehouse, name, database)
    warehouse.spark.catalog.createTable(
        quoted(database, name),
        warehouse.path(name),
        "parquet",
        warehouse.read(name).schema,
    )


def unpublish(warehouse: Warehouse, name: str, database: str = "default") -> None:
    """Drop a published table or view from the catalog if it exists, keeping its data files."""
    catalog = warehouse.spark.catalog
    qualified_name = quoted(database, name)
    if not catalog.tableExists(qualified_name):
        return
    object_type = {"EXTERNAL": "TABLE", "VIEW": "VIEW"}.get(
        catalog.getTable(qualified_name).tableType
    )
    if object_type is None:
        raise ValueError(
            f"{qualified_name} wasn't published from a warehouse; dropping it would lose data"
        )
    warehouse.spark.sql(f"DROP {object_type} {qualified_name}")


def quoted(*parts: str) -> str:
    """Build a qualified SQL identifier, escaping and backtick-quoting each part."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
