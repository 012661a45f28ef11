"""Protected tree pipelines: register data, species parsed from its web pages, and tree locations."""
