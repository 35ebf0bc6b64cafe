"""Column expressions over a day's reading array, all JVM-side built-ins."""

from loadshape.functions.arrays import array_total, is_complete, number_text, slice_slots, slot_mean, split_label

__all__ = ["array_total", "is_complete", "number_text", "slice_slots", "slot_mean", "split_label"]
