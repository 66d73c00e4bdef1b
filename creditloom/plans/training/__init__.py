"""Training jobs for default and reward models. Models are saved in the format that the scoring jobs read."""
