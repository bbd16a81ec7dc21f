"""NumPy routines that run on bounded-size data inside a Spark task."""
