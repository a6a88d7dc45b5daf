"""DataFrame operators: messages and layers, posts and listings, threads, polls and reports."""
