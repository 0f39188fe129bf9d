"""Select and merge public event permits."""
