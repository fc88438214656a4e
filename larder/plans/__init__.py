"""Jobs that chain the operators through the layer store, and runs over an export folder."""
