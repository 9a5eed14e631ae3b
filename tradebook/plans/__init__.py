"""Jobs: each takes (spark, data_dir) and returns one lazy DataFrame."""
