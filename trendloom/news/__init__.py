"""Transform news headlines and social posts into a star schema of entity mentions."""
