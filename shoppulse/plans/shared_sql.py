"""DuckDB window and date expressions shared by the `*_sql` modules."""


def floor_to(ts_expr: str, step: int) -> str:
    return f"({ts_expr} - (({ts_expr}) % {step} + {step}) % {step})"


def hour_end(ts_expr: str) -> str:
    return f"({floor_to(ts_expr, 3600)} + 3600)"


def window_ends(ts_expr: str, size: int, slide: int) -> str:
    """Return SQL that explodes a row into one row per sliding window containing `ts_expr`."""
    start = floor_to(ts_expr, slide)
    return f"unnest(generate_series({start} + {slide}, {start} + {size}, {slide}))"


def shop_day(ts_expr: str) -> str:
    return f"make_timestamp(({ts_expr} + 8 * 3600) * 1000000)::DATE"
