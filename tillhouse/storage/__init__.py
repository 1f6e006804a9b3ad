"""Storage for results: the layered warehouse and scratch space on shared storage."""
