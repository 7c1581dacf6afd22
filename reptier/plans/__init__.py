"""Jobs: each public function takes a Warehouse (and parameters) and returns a DataFrame."""
