"""Column-level helpers: text cleaning, numeric coercion, period dates, file names."""
