from tests.fixtures import at_scale, empty_dir, rough_dir, small_dir, spark, tiny_dir

__all__ = ["at_scale", "empty_dir", "rough_dir", "small_dir", "spark", "tiny_dir"]
