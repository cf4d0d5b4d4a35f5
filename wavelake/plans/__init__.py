"""Jobs and queries: each public function either takes DataFrames and returns
a lazy plan, or takes (spark, data_dir) and reads the delivered tables."""
