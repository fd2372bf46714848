"""Operators that prepare text corpora for training language models.

| Module | Purpose |
|---|---|
| `quality` | Scores text quality with a model trained on trusted examples and the unlabelled corpus |
| `url_filter` | Allows or blocks URLs by glob rules |
| `line_dedup` | Removes lines repeated across many documents |
| `near_dedup` | Clusters near-duplicate documents by word shingle similarity |
| `substring_dedup` | Removes repeated byte substrings after their first occurrence |
| `fingerprints` | Hashes the most distinctive terms of each document |
| `neighbours` | Runs nearest-neighbour search over vectors |
| `bpe` | Encodes text to token ids and back with streaming BPE |
| `packing` | Packs documents into training sequences in order |
| `chat` | Converts conversations to token prefix trees |

A document table has an integer `doc_id` and a string `text`. Unless documented otherwise:

- Null text is treated as an empty string, and an empty input produces an empty result.
- Each document is processed whole, so task memory scales with the task's longest document.
- Operators that add columns preserve the input rows and all other columns, regardless of name. An
  existing column with the same name as an output column is overwritten.
- Intermediate tables are written under `spark.checkpoint.dir`, so losing an executor reruns only
  that executor's tasks.
- Per-key aggregates are materialized before they are joined. Adaptive query execution (AQE) can
  then split a skewed key across many tasks, so keep it enabled.
"""
