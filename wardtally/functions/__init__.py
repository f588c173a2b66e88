"""Column expressions shared by batch and streaming jobs. None of them runs Python on executors."""
