"""The bronze, silver and gold models, and the batch jobs that materialize them."""
