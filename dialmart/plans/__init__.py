"""End-to-end jobs that read inputs, run the operators, and write and validate the results."""
