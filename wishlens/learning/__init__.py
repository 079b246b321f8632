"""Statistical models for reviews. Row-level data stays in Spark; only bounded-size parameters are collected."""
