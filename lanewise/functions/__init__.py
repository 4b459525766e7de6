"""Column expressions and small executor-side kernels used to build the operators."""
