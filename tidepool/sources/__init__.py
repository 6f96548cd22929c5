"""Reading and writing: catalog tables, CSV folders, text folders and streams."""
