"""Jobs over a folder of shop tables: each builds one output from the stored tables."""
