"""Column expressions and the model maths that run inside Arrow batches."""
