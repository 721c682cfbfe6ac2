"""Column expressions that run entirely in the JVM and support batch and streaming DataFrames."""
