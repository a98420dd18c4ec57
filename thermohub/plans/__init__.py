"""Named jobs: each takes the session and the folder holding the tables and returns a DataFrame."""
