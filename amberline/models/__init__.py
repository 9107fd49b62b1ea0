"""Statistical models on the fact tables. Spark does all row-level processing; only parameters are collected."""
