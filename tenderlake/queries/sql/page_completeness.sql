$run_completeness
