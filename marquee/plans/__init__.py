"""End-to-end analyses: each takes a session and a data folder and returns a lazy DataFrame."""
