"""Process write requests in bulk, with the same result as applying them sequentially."""
