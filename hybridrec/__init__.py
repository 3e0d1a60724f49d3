"""hybridrec: a hybrid movie recommender built on Spark DataFrames.

Users are split by how many ratings they gave.  Heavy users (more than a
threshold, 200 by default) are served by an alternating-least-squares factor
model; light users get, for each of their best-rated items, the most similar
catalog item by TF-IDF cosine over genres.  Every step is a DataFrame or
Spark ML operation, so the same code runs on a laptop and on a cluster.

Subpackages:

* ``sources``   -- table readers and writers: Parquet tables, CSV files,
  the factor model directory and the stored recommendation lists.
* ``functions`` -- column expressions: id parsing, rating checks, hashing,
  genre tokenization.
* ``operators`` -- DataFrame-to-DataFrame steps: activity and cohorts,
  cleaning, splits, TF-IDF, similarity, content and collaborative
  recommendation, tuning, serving.
* ``plans``     -- end-to-end jobs that read a folder of tables and return
  (and, where the job stores output, write) their result.
* ``streaming`` -- restartable Structured Streaming jobs over the rating
  feed, the request stream and uploaded rating files.
"""

__version__ = "0.1.0"
