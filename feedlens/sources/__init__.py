"""Sources and sinks for posts: files, topics, line feeds and databases."""
