SELECT *, round_even(mean_units * 10, 0) / 10 AS avg_units FROM $mean_units
