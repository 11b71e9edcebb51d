"""Additional analyses built on the same tables and metrics as the standard reports."""
