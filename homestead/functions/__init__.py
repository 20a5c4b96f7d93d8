"""Column expressions shared by operators and jobs."""

from homestead.functions.hashing import draw, uniform_draw

__all__ = ["draw", "uniform_draw"]
