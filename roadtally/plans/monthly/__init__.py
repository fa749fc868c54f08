"""The monthly batch: accidents per month and commune, published as one folder per month."""
