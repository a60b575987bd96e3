"""Column expressions, and the bridge to the numpy kernels that run inside tasks."""
