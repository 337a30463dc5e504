"""Jobs that incrementally update tables as files, pages and crawls arrive."""
