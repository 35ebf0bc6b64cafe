"""loadshape: Spark-native analytics for metered daily load profiles.

A day of one sensor is one row: 144 ten-minute readings in an array. The library
dedupes deliveries, labels each day with the next day's mean, splits and folds the
labelled days, fits and scores forest and network forecasts, clusters load shapes
and reports on all of it, as DataFrame-in, DataFrame-out functions.
"""

SLOTS = 144
