"""Named jobs: each takes a Spark session and a table folder, returns a DataFrame."""
