"""The music catalogue: releases, artists and streams."""
