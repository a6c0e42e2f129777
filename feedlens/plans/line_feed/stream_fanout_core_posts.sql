SELECT unnest(['topic', 'table']) AS sink, text, subreddit, score, num_comments FROM lines
