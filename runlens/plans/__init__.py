"""Model builders and the jobs that publish each dataset."""
