"""Release configuration: document loading, typed models and validation."""
