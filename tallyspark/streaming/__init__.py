"""Structured Streaming jobs over documents, edges and item feeds.

Each job reads its source table in ``data_dir`` as a Parquet file stream, processes all available
files (at least one is required) and returns the cumulative result. Its checkpoint and output tables
are written to ``work_dir``. Rerunning with the same ``work_dir`` and parameters, after a crash or
on a schedule, resumes with the unprocessed files; different parameters are rejected. Without
``work_dir``, the job starts from scratch under ``spark.checkpoint.dir``.

The jobs in ``counts`` and ``summaries`` also accept ``run_options``. With ``idle_seconds``, a job
polls its source in one-second micro-batches until no file has arrived for that long; if it is
infinite, the job runs until its query is stopped. With ``read_only``, the job consumes no input and
returns the result of the last committed batch, even while another process is running the stream.

Results cover the entire stream, so there are no watermarks and late rows are always included.
"""

DOCUMENT_SCHEMA = "doc_id long, file_name string, load_date date, text string"
EDGE_SCHEMA = "u long, v long, load_date date"
ITEM_SCHEMA = "record_id long, port long, batch_time timestamp, item long"
LINE_SCHEMA = "record_id long, port long, batch_time timestamp, line string"
