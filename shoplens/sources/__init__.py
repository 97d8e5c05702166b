"""Table schemas, readers and output locations."""

from shoplens.sources.schemas import SHOP_SCHEMAS, TEXT_COLUMNS
from shoplens.sources.tables import SchemaMismatch, ShopTables, load_shop, read_table

__all__ = ["SHOP_SCHEMAS", "TEXT_COLUMNS", "SchemaMismatch", "ShopTables", "load_shop", "read_table"]
