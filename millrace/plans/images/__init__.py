"""Audit, preprocess, search and classify a folder of labelled greyscale images."""

from millrace.plans.images.augmentation import image_augmented_set
from millrace.plans.images.classifiers import (
    image_dense_network,
    image_softmax_submission,
)
from millrace.plans.images.comparison import image_reduced_model_comparison
from millrace.plans.images.fire import image_fire_detector
from millrace.plans.images.folder import (
    image_folder_audit,
    image_tensor_prepare,
    load_picture_folder,
)
from millrace.plans.images.naive_bayes import (
    image_classification_report,
    image_kernel_naive_bayes,
    image_naive_bayes,
)
from millrace.plans.images.transfer import (
    image_augmented_transfer_training,
    image_pretrained_transfer,
)

__all__ = [
    "image_augmented_set",
    "image_augmented_transfer_training",
    "image_classification_report",
    "image_dense_network",
    "image_fire_detector",
    "image_folder_audit",
    "image_kernel_naive_bayes",
    "image_naive_bayes",
    "image_pretrained_transfer",
    "image_reduced_model_comparison",
    "image_softmax_submission",
    "image_tensor_prepare",
    "load_picture_folder",
]
