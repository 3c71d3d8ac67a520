"""Evaluate measures on the star schema, grouped by dimensions and filtered by slicers and role."""

from wellstar.reporting.evaluate import evaluate
from wellstar.reporting.grains import cube, rollup
from wellstar.reporting.selection import EVERYTHING, Selection
from wellstar.reporting.slicing import apply_role, apply_slicers

__all__ = [
    "EVERYTHING",
    "Selection",
    "apply_role",
    "apply_slicers",
    "cube",
    "evaluate",
    "rollup",
]
