"""Domain jobs: each public function returns a DataFrame."""
