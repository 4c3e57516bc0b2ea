"""Statistical models of film run length and audience reception."""
