"""Reading and writing feed data: stored raw tables, incoming archives, the
dated snapshot store, archive members and the raw text layer."""
