"""Raw table schemas, readers, the CSV landing parser and loaders."""
