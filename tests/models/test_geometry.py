import numpy as np
import pytest

from millrace.models.kernels import LandmarkFeatures, cubic_kernel, radial_kernel


@pytest.mark.parametrize("kernel", [radial_kernel, cubic_kernel])
def test_landmark_features_reproduce_kernel_with_duplicate_landmarks(kernel):
    points = np.random.default_rng(1).normal(size=(40, 3))
    landmarks = points[[0, 0, *range(15)]]
    feature_map = LandmarkFeatures.of(kernel, landmarks)
    assert feature_map(points) @ feature_map(landmarks).T == pytest.approx(
        kernel(points, landmarks), abs=1e-6
    )
