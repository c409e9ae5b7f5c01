"""Jobs taking (spark, tables_dir): read the tables, run the operators, write the outputs."""
