"""Model pipeline, training and evaluation workflows, and the jobs that read a data folder."""
