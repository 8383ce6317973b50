"""threadlens: discussion analytics on Spark DataFrames.

The library turns forum post and comment snapshots into clean, deduplicated,
scored and aggregated datasets and reports.  Every operator is a plain
function from ``Column`` to ``Column`` or from ``DataFrame`` to ``DataFrame``
so that it composes with ``df.transform``; the jobs in ``threadlens.plans``
wire them to tables on storage.
"""

__version__ = "0.1.0"
