"""cadence: content-based music recommendation as Spark jobs.

The library reads a track catalog, a feed of delivered CSV files, playlists and
seed requests; cleans and merges them; builds scaled audio-feature vectors;
clusters tracks with a reproducible k-means; and ranks tracks by cosine
similarity to turn seed tracks into ordered playlists.

Subpackages:

* ``sources``   - table readers and the CSV parsing of delivered feed files.
* ``functions`` - column expressions shared by many jobs (text normalisation,
  release years, the audio feature list).
* ``operators`` - reusable DataFrame operators: current catalog, scaler,
  k-means, silhouette, cosine top-k search, co-occurrence counting.
* ``plans``     - one function per job, taking ``(spark, tables_dir)`` and
  returning a DataFrame.
* ``streaming`` - Structured Streaming versions of the feed ingest, playlist
  serving and trending jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
