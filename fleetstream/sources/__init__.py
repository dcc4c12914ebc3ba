"""Reading topic dumps and stored tables, typing messages, and publishing them."""
