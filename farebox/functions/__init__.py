"""Column expressions shared by the operators and plans."""

from farebox.functions.columns import (
    any_true,
    band,
    double_text,
    flag,
    in_half_open,
    is_true,
    not_in,
    pearson,
    round_half_up,
    speed_mph,
    ts,
    wall_micros,
    wall_seconds,
)

__all__ = [
    "any_true",
    "band",
    "double_text",
    "flag",
    "in_half_open",
    "is_true",
    "not_in",
    "pearson",
    "round_half_up",
    "speed_mph",
    "ts",
    "wall_micros",
    "wall_seconds",
]
