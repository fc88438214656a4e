"""DuckDB SQL that states what the loaders and the layer store return."""

from __future__ import annotations

from larder.sources.tables import PRODUCT_COLUMNS, RECIPE_COLUMNS

# The product export with its eight used columns, values unchanged.
LOAD_PRODUCTS_SQL = f"SELECT {', '.join(PRODUCT_COLUMNS)} FROM products"

# The recipe list, unchanged.
LOAD_RECIPES_SQL = f"SELECT {', '.join(name for name, _ in RECIPE_COLUMNS)} FROM recipes"
