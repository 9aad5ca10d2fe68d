"""Jobs that train statistical models on the cases, and their feature extraction."""
