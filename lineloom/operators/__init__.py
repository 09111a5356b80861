"""DataFrame-to-DataFrame operators over run events and over the tables they describe."""
