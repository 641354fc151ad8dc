"""Column expressions: location rules, ranking of score vectors, storage JSON."""
