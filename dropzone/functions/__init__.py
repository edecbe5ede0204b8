"""Column-level functions: measure parsing, ratios, labels and map geometry."""

from dropzone.functions.measures import (
    angle_label_from_text,
    area_bin,
    bearing_degrees,
    cause_key,
    distance_m,
    measure,
    name_key,
    ratio_label,
    walk_per_ride,
)

__all__ = [
    "angle_label_from_text",
    "area_bin",
    "bearing_degrees",
    "cause_key",
    "distance_m",
    "measure",
    "name_key",
    "ratio_label",
    "walk_per_ride",
]
