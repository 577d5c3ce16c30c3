"""Column expressions shared by the operators."""

from tickbars.functions.decimals import price_from_double, round_ratio
from tickbars.functions.symbols import normalize_symbol

__all__ = ["normalize_symbol", "price_from_double", "round_ratio"]
