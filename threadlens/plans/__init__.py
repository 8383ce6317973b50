"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet table per input (``post_snapshots``,
``comment_snapshots``, ``post_dumps``, ``hand_labels``, ``taxonomy`` and the
word lists).  Jobs that write datasets put them in a fresh folder under the
session's checkpoint folder and return what they read back or counted.
"""
